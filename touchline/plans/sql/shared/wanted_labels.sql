SELECT * FROM (VALUES
    ('Oczekiwane gole (xG)', 'xg'),
    ('Posiadanie piłki', 'possession'),
    ('Strzały łącznie', 'total_shots'),
    ('Strzały na bramkę', 'shots_on_target'),
    ('Wielkie szanse', 'big_chances'),
    ('Rzuty rożne', 'corners'),
    ('Żółte kartki', 'yellow_cards')
) AS wanted(wanted_label, statistic)
