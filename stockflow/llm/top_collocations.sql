WITH clauses AS (
  SELECT coalesce(lang, 'und') AS lang,
         regexp_extract_all(unnest(regexp_split_to_array(
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
  FROM documents
),
counts AS (
  SELECT lang, words[first:first + width - 1] AS words, count(*) AS a
  FROM (SELECT *, generate_subscripts(words, 1) AS first FROM clauses), range(1, 4) widths(width)
  WHERE first + width - 1 <= len(words)
  GROUP BY ALL
),
candidates AS (FROM counts WHERE a >= 10 AND len(words) > 1),
nested AS (SELECT lang, unnest([words[:2], words[2:]]) AS words, a FROM candidates WHERE len(words) = 3),
scored AS (
  SELECT c.lang, array_to_string(c.words, ' ') AS phrase, c.a, head.a AS l, tail.a AS r,
         (1000000::HUGEINT * c.a * c.a // (head.a::HUGEINT * tail.a))::BIGINT AS score
  FROM (SELECT *, unnest(range(1, len(words))) AS k FROM candidates) c
  JOIN counts head ON head.lang = c.lang AND head.words = c.words[:k]
  JOIN counts tail ON tail.lang = c.lang AND tail.words = c.words[k + 1:]
  ANTI JOIN nested ON nested.lang = c.lang AND nested.words = c.words AND 100 * nested.a >= 50 * c.a
  QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored
JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM clauses GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
