"""DuckDB statements that state what the passenger profile and feature jobs return."""

from __future__ import annotations

_NUM = ["PassengerId", "Survived", "Pclass", "Age", "SibSp", "Parch", "Fare", "cabin_score"]

PASSENGER_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count("{c}") AS count, avg("{c}"::DOUBLE) AS mean,
       CASE WHEN count("{c}") >= 2 THEN stddev_samp("{c}"::DOUBLE) END AS std, min("{c}"::DOUBLE) AS min,
       quantile_cont("{c}"::DOUBLE, 0.25) AS q25, quantile_cont("{c}"::DOUBLE, 0.5) AS q50,
       quantile_cont("{c}"::DOUBLE, 0.75) AS q75, max("{c}"::DOUBLE) AS max FROM passengers""" for c in _NUM)

PASSENGER_CORRELATIONS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{a}' AS col_a, '{b}' AS col_b,
       CASE WHEN regr_count("{b}", "{a}") >= 2 AND regr_sxx("{b}", "{a}") > 0 AND regr_syy("{b}", "{a}") > 0
            THEN {'1.0' if a == b else f'greatest(-1.0, least(1.0, regr_sxy("{b}", "{a}") / sqrt(regr_sxx("{b}", "{a}") * regr_syy("{b}", "{a}"))))'}
       END AS corr,
       CAST(regr_count("{b}", "{a}") AS BIGINT) AS n_pairs FROM passengers""" for a in _NUM for b in _NUM)

SURVIVAL_RATE_BY_CATEGORY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS attribute, CAST("{c}" AS VARCHAR) AS level, count(*) AS n, avg(Survived::DOUBLE) AS survival_rate
FROM passengers WHERE "{c}" IS NOT NULL GROUP BY 2""" for c in ["Pclass", "Sex", "SibSp", "Parch", "Embarked"])

PASSENGER_DERIVED_FEATURES_SQL = r"""
WITH g AS (SELECT Ticket, count(*) AS n FROM passengers GROUP BY Ticket),
p AS (SELECT p.*, CAST(g.n AS INTEGER) AS ticket_group_size,
             CASE WHEN regexp_matches(Name, '^.*?, [^.]*\.') THEN regexp_extract(Name, '^.*?, ([^.]*)\.', 1) END AS title,
             regexp_extract(coalesce(Cabin, ''), '([0-9]+)', 1) AS room
      FROM passengers p LEFT JOIN g ON p.Ticket IS NOT DISTINCT FROM g.Ticket)
SELECT PassengerId, CAST(SibSp + Parch + 1 AS INTEGER) AS family_size,
       CASE WHEN SibSp + Parch + 1 = 1 THEN 1 ELSE 0 END AS is_alone, ticket_group_size,
       Fare / ticket_group_size AS fare_per_person,
       CASE WHEN Fare <> 0 THEN Age / Fare END AS age_fare_ratio,
       CAST(length(Name) AS INTEGER) AS name_length,
       CAST(CASE WHEN trim(Name) = '' THEN 0 ELSE len(string_split(trim(regexp_replace(Name, '\s+', ' ', 'g')), ' ')) END AS INTEGER)
         AS name_word_count,
       title,
       CASE WHEN title = 'Mr' THEN 'Mr' WHEN title IN ('Mrs', 'Mme') THEN 'Mrs' WHEN title IN ('Miss', 'Mlle', 'Ms') THEN 'Miss'
            ELSE 'Other' END AS title_group,
       CASE WHEN Cabin IS NULL THEN 'Unknown' ELSE substring(Cabin, 1, 1) END AS cabin_deck,
       CASE WHEN room <> '' THEN TRY_CAST(room AS INTEGER) END AS cabin_room_number
FROM p"""

IMPUTE_EMBARKED_MODE_SQL = """
WITH m AS (SELECT Embarked FROM passengers WHERE Embarked IS NOT NULL GROUP BY Embarked
           ORDER BY count(*) DESC, Embarked LIMIT 1)
SELECT PassengerId, coalesce(p.Embarked, (SELECT Embarked FROM m)) AS Embarked, p.Embarked IS NULL AS imputed
FROM passengers p"""

_HASH = "('0x' || substr(md5('split42:' || CAST(PassengerId AS VARCHAR)), 1, 15))::BIGINT"

PASSENGER_SPLIT_SQL = f"""
WITH p AS (SELECT PassengerId, min(Survived) AS Survived FROM passengers GROUP BY PassengerId),
r AS (SELECT PassengerId, Survived,
             row_number() OVER (PARTITION BY Survived ORDER BY {_HASH}, PassengerId) AS k,
             count(*) OVER (PARTITION BY Survived) AS nc FROM p)
SELECT PassengerId, CASE WHEN k <= floor(0.25 * nc + 0.5) THEN 'test' ELSE 'train' END AS split FROM r"""

PASSENGER_FEATURES_SQL = f"""
WITH d AS (SELECT PassengerId, min({{'Survived': Survived, 'Pclass': Pclass, 'Name': Name, 'Sex': Sex, 'Age': Age, 'SibSp': SibSp, 'Parch': Parch, 'Ticket': Ticket, 'Fare': Fare, 'Cabin': Cabin, 'Embarked': Embarked, 'cabin_score': cabin_score}}) AS r FROM passengers GROUP BY PassengerId),
p AS (SELECT PassengerId, r.Survived AS Survived, r.Pclass AS Pclass, r.Name AS Name, r.Sex AS Sex, r.Age AS Age, r.SibSp AS SibSp, r.Parch AS Parch, r.Ticket AS Ticket, r.Fare AS Fare, r.Cabin AS Cabin, r.Embarked AS Embarked, r.cabin_score AS cabin_score FROM d),
m AS (SELECT Embarked FROM p WHERE Embarked IS NOT NULL GROUP BY Embarked ORDER BY count(*) DESC, Embarked LIMIT 1),
g AS (SELECT Ticket, count(*) AS n FROM p GROUP BY Ticket),
r AS (SELECT PassengerId, Survived,
             row_number() OVER (PARTITION BY Survived ORDER BY {_HASH}, PassengerId) AS k,
             count(*) OVER (PARTITION BY Survived) AS nc FROM p),
s AS (SELECT PassengerId, CASE WHEN k <= floor(0.25 * nc + 0.5) THEN 'test' ELSE 'train' END AS split FROM r),
e AS (
  SELECT p.PassengerId, s.split, p.Survived AS label,
         CASE p.Sex WHEN 'male' THEN 1.0 WHEN 'female' THEN 0.0 END::DOUBLE AS Sex, p.Age::DOUBLE AS Age,
         (p.SibSp + p.Parch + 1)::DOUBLE AS family_size,
         CASE WHEN p.SibSp + p.Parch + 1 = 1 THEN 1.0 ELSE 0.0 END AS is_alone,
         g.n::DOUBLE AS ticket_group_size, p.Fare / g.n AS fare_per_person, p.cabin_score,
         CASE WHEN coalesce(p.Embarked, (SELECT Embarked FROM m)) = 'C' THEN 1.0 ELSE 0.0 END AS Embarked_C,
         CASE WHEN coalesce(p.Embarked, (SELECT Embarked FROM m)) = 'Q' THEN 1.0 ELSE 0.0 END AS Embarked_Q,
         CASE WHEN coalesce(p.Embarked, (SELECT Embarked FROM m)) = 'S' THEN 1.0 ELSE 0.0 END AS Embarked_S,
         CASE WHEN p.Pclass = 1 THEN 1.0 ELSE 0.0 END AS Pclass_1,
         CASE WHEN p.Pclass = 2 THEN 1.0 ELSE 0.0 END AS Pclass_2,
         CASE WHEN p.Pclass = 3 THEN 1.0 ELSE 0.0 END AS Pclass_3
  FROM p JOIN s USING (PassengerId) LEFT JOIN g ON p.Ticket IS NOT DISTINCT FROM g.Ticket
),
med AS (SELECT quantile_cont(Age, 0.5) AS v FROM e WHERE split = 'train'),
e2 AS (SELECT * REPLACE (coalesce(Age, (SELECT v FROM med)) AS Age) FROM e),
st AS (SELECT {", ".join(f"avg({c}) AS m_{c}, CASE WHEN coalesce(stddev_pop({c}), 0) = 0 THEN 1.0 ELSE stddev_pop({c}) END AS s_{c}" for c in ["Age", "family_size", "ticket_group_size", "fare_per_person", "cabin_score"])}
       FROM e2 WHERE split = 'train')
SELECT PassengerId, split, label, Sex,
       {", ".join(f"({c} - st.m_{c}) / st.s_{c} AS {c}" if c in ("Age", "family_size", "ticket_group_size", "fare_per_person", "cabin_score") else c for c in ["Age", "family_size", "is_alone", "ticket_group_size", "fare_per_person", "cabin_score"])},
       Embarked_C, Embarked_Q, Embarked_S, Pclass_1, Pclass_2, Pclass_3
FROM e2, st"""
