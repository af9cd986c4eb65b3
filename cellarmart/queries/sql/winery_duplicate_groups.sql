WITH RECURSIVE spellings AS (
    SELECT wineryid, unnest([
        'name ' || nullif(trim(regexp_replace(lower(wineryname), ' +', ' ', 'g'), ' '), ''),
        'site ' || nullif(rtrim(regexp_replace(lower(website), '^(https?://)?(www\.)?', ''), '/'), '')
    ]) AS spelling FROM wineries
), ties AS (
    SELECT DISTINCT a.wineryid AS one, b.wineryid AS other FROM spellings a JOIN spellings b USING (spelling)
), reached(wineryid, other) AS (
    SELECT wineryid, wineryid FROM wineries
    UNION SELECT wineryid, ties.other FROM reached JOIN ties ON ties.one = reached.other
)
SELECT wineryid, min(other) AS groupid, count(*) AS group_size FROM reached GROUP BY wineryid
