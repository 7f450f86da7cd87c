WITH states AS (
    SELECT
        id, NULL::TIMESTAMP AS since,
        struct_pack(birthdate, country_code, web_user_agent) AS profile
    FROM shop_users
    UNION ALL
    SELECT
        id, changed_at,
        CASE
            WHEN change_kind <> 'delete' THEN struct_pack(birthdate, country_code, web_user_agent)
        END
    FROM changes
    QUALIFY change_id = max(change_id) OVER (PARTITION BY id, changed_at)
),
turns AS (
    FROM states
    QUALIFY profile IS DISTINCT FROM lag(profile) OVER (PARTITION BY id ORDER BY since NULLS FIRST)
),
periods AS (
    SELECT *, lead(since) OVER (PARTITION BY id ORDER BY since NULLS FIRST) AS valid_to
    FROM turns
)
SELECT
    id,
    (row_number() OVER (PARTITION BY id ORDER BY since NULLS FIRST))::INTEGER AS version_no,
    profile.birthdate, profile.country_code, profile.web_user_agent,
    since AS valid_from, valid_to
FROM periods
WHERE profile IS NOT NULL
