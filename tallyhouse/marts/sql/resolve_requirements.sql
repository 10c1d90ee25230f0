WITH requirements AS (
    SELECT crate_id, req, count(*) AS uses, string_split(replace(req, ' ', ''), ',') AS terms,
        list_bool_and([regexp_full_match(t, '\*|\d+(\.\d+){0,2}\.\*|(>=|<=|[<>=~^])?\d+(\.\d+){0,2}') FOR t IN terms]) AS supported
    FROM raw_dependencies GROUP BY crate_id, req
), terms AS (
    SELECT crate_id, req, IF(term LIKE '%*', '=', regexp_extract(term, '^\D*')) AS op,
        regexp_extract_all(term, '\d+')::HUGEINT[] AS p
    FROM (SELECT *, unnest(terms) AS term FROM requirements WHERE supported)
), releases AS (
    SELECT id, crate_id, TRY_CAST(string_split(num_no_build, '.') AS HUGEINT[]) AS v
    FROM raw_versions WHERE yanked = 'f' AND regexp_full_match(num_no_build, '\d+\.\d+\.\d+')
), matches AS (
    SELECT crate_id, req, id, v
    FROM (
        SELECT *, v[:len(p)] AS head,
            IF(op = '~', least(len(p), 2), coalesce(list_position([x > 0 FOR x IN p], true), len(p))) AS fixed
        FROM terms JOIN releases USING (crate_id)
    )
    GROUP BY crate_id, req, id, v
    HAVING bool_and(CASE op
        WHEN '=' THEN head = p WHEN '>' THEN head > p WHEN '>=' THEN head >= p
        WHEN '<' THEN head < p WHEN '<=' THEN head <= p
        ELSE head >= p AND v[:fixed] = p[:fixed]
    END)
    QUALIFY row_number() OVER (PARTITION BY crate_id, req ORDER BY v DESC, id DESC) = 1
)
SELECT crate_id, req, uses, id AS version_id,
    CASE WHEN NOT supported THEN 'unsupported' WHEN id IS NULL THEN 'unmatched' ELSE 'resolved' END AS status
FROM requirements LEFT JOIN matches USING (crate_id, req)
