-- Whether passengers can be trained on survived, and the candidate feature columns.
SELECT true AS target_present, count(*) AS n_rows, count(*) >= 10 AS enough_rows, count(*) >= 10 AS ok,
       ['passenger_id', 'pclass', 'full_name', 'sex', 'age', 'sib_sp', 'parch', 'ticket', 'fare', 'cabin', 'embarked']
         AS candidate_features
FROM passengers
