-- Stored games per sport and in total.
WITH parts AS (
    SELECT line, lower(trim(sport)) AS sport, source, received_at,
           len(string_split(line, ',')) AS n_fields,
           trim(regexp_replace(trim(list_extract(string_split(line, ','), 1)), '^"|"$', '', 'g')) AS team1, trim(regexp_replace(trim(list_extract(string_split(line, ','), 2)), '^"|"$', '', 'g')) AS team2, trim(regexp_replace(trim(list_extract(string_split(line, ','), 3)), '^"|"$', '', 'g')) AS d, trim(regexp_replace(trim(list_extract(string_split(line, ','), 4)), '^"|"$', '', 'g')) AS s1, trim(regexp_replace(trim(list_extract(string_split(line, ','), 5)), '^"|"$', '', 'g')) AS s2
    FROM result_feed
),
parsed AS (
    SELECT *,
           coalesce(CASE WHEN regexp_matches(d, '^\d{4}-\d{2}-\d{2}$') THEN TRY_CAST(try_strptime(d, '%Y-%m-%d') AS DATE) END,
                    CASE WHEN regexp_matches(d, '^\d{1,2}/\d{1,2}/\d{4}$') THEN TRY_CAST(try_strptime(d, '%m/%d/%Y') AS DATE) END)
               AS game_date,
           CASE WHEN regexp_matches(s1, '^[+-]?[0-9]+$') THEN TRY_CAST(s1 AS INTEGER) END AS team1_score,
           CASE WHEN regexp_matches(s2, '^[+-]?[0-9]+$') THEN TRY_CAST(s2 AS INTEGER) END AS team2_score
    FROM parts
),
ok AS (
    SELECT *, CASE WHEN team1_score > team2_score THEN true WHEN team1_score < team2_score THEN false END AS team1_won,
           CASE lower(source) WHEN 'official' THEN 0 WHEN 'scrape' THEN 1 WHEN 'community' THEN 2 ELSE 3 END AS rank
    FROM parsed
    WHERE n_fields >= 4 AND lower(team1) <> 'team1' AND game_date IS NOT NULL
),
best AS (SELECT sport, min(rank) AS rank FROM ok GROUP BY sport),
kept AS (SELECT ok.* FROM ok JOIN best ON ok.sport = best.sport AND ok.rank = best.rank),
store AS (SELECT DISTINCT sport, team1, team2, game_date FROM kept)
SELECT sport, count(*) AS games FROM store GROUP BY ROLLUP (sport)
