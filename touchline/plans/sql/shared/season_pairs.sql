SELECT * FROM (VALUES ('2021/22', '2022/23'), ('2022/23', '2023/24'), ('2023/24', '2024/25'))
    AS pairs(earlier, later)
