"""Reference queries for the corpus jobs that can be expressed in DuckDB SQL. Not executed by any job."""

TOP_COLLOCATIONS = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           regexp_extract_all(unnest(regexp_split_to_array(folded, '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM (SELECT lang, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
          FROM documents)),
counts AS (
    SELECT lang, words[start:start + size - 1] AS words, count(*) AS f
    FROM (SELECT *, unnest(range(1, len(words) - size + 2)) AS start FROM pieces, range(1, 4) sizes(size))
    GROUP BY 1, 2 HAVING f >= 10),
extensions AS (
    SELECT lang, words[start:start + 1] AS words, max(f) AS around, count_if(start = 2) AS to_left,
           count_if(start = 1) AS to_right
    FROM counts, range(1, 3) starts(start) WHERE len(words) = 3 GROUP BY 1, 2),
weakest AS (
    SELECT cut.lang, cut.words, cut.f AS a, head.f AS l, tail.f AS r,
           (1000000 * a::HUGEINT * a // (l::HUGEINT * r))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM counts) cut
    JOIN counts head ON head.lang = cut.lang AND head.words = cut.words[:k]
    JOIN counts tail ON tail.lang = cut.lang AND tail.words = cut.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY cut.lang, cut.words ORDER BY score, k) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, array_to_string(words, ' ')) AS rank,
       array_to_string(words, ' ') AS phrase, a, l, r, n, score, coalesce(to_left, 0)::BIGINT AS left_extensions,
       coalesce(to_right, 0)::BIGINT AS right_extensions
FROM weakest LEFT JOIN extensions USING (lang, words)
JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
WHERE (100 * around >= 50 * a) IS NOT TRUE
QUALIFY rank <= 2000
"""
