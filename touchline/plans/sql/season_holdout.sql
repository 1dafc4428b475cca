SELECT league, season, team, target, if(season = '2024/25', 'test', 'train') AS split
FROM ($season_labels) WHERE season IN ('2021/22', '2022/23', '2023/24', '2024/25')
