WITH runs AS (
    SELECT substr(territory_uid, 7) AS code_commune, updated_at
    FROM {{normalize_collects}}
    WHERE territory_uid IS NOT NULL
)
SELECT code_commune, 'never_collected' AS gap, min(nom_commune) AS nom_commune,
       0 AS run_count, NULL::TIMESTAMP AS last_run_at
FROM territories ANTI JOIN runs USING (code_commune)
WHERE code_commune IS NOT NULL
GROUP BY code_commune
UNION ALL
SELECT code_commune, 'unlisted', NULL, count(*), max(updated_at)
FROM runs ANTI JOIN territories USING (code_commune)
GROUP BY code_commune
