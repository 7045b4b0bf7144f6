WITH RECURSIVE moves AS (
    SELECT * FROM movements WHERE episode_ref IS NOT NULL AND end_date > start_date
),
handovers AS (
    SELECT a.episode_ref AS giver, a.end_date AS leaves, b.episode_ref AS taker, b.start_date AS arrives
    FROM moves a JOIN moves b USING (place_ref)
    WHERE a.episode_ref <> b.episode_ref AND b.start_date BETWEEN a.end_date AND a.end_date + INTERVAL 24 HOUR
),
chains(episode_ref, since, hops, carrier_ref) AS (
    SELECT episode_ref, min(extrac_date), 0, episode_ref
    FROM microbiology
    WHERE source = 'antibiograms' AND sensitivity = 'R' AND episode_ref IS NOT NULL AND extrac_date IS NOT NULL
    GROUP BY episode_ref
    UNION
    -- A shortest chain uses no handover twice, which bounds the walk where handovers form a cycle.
    SELECT taker, arrives, hops + 1, min(carrier_ref)
    FROM chains JOIN handovers ON giver = episode_ref AND leaves >= since
    WHERE hops < (SELECT count(DISTINCT (taker, arrives)) FROM handovers)
    GROUP BY ALL
)
SELECT DISTINCT ON (episode_ref) episode_ref, hops, carrier_ref FROM chains ORDER BY hops, carrier_ref
