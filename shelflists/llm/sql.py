"""DuckDB reference queries for results expressible in SQL. Written for clarity, not for scale."""

_WORDS_SQL = r"regexp_extract_all({text}, '[^\x20\x09-\x0D]+')"
_TEXT_SQL = "coalesce(text, '')"
_LOWER_TEXT_SQL = f"translate({_TEXT_SQL}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

RULE_VERDICTS = rf"""
WITH parts AS (
    SELECT doc_id, {_TEXT_SQL} AS body, {_WORDS_SQL.format(text=_TEXT_SQL)} AS words,
           [line FOR line IN string_split({_TEXT_SQL}, chr(10))
                 IF len({_WORDS_SQL.format(text="line")}) > 0] AS lines
    FROM documents),
phrases AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS place, unnest(words[:-3]) AS one,
           unnest(words[2:-2]) AS two, unnest(words[3:]) AS three
    FROM parts WHERE len(words) > 2),
repeated AS (
    SELECT doc_id, place FROM phrases
    QUALIFY count(*) OVER (PARTITION BY doc_id, one, two, three) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT word) AS n
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS word FROM repeated) GROUP BY 1),
measured AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(covered.n, 0) AS n_repeat_words,
           len(lines) AS n_lines,
           len([line FOR line IN lines IF regexp_matches(line, '[.!?"”。][ \t\r]*$')]) AS n_finished,
           len(regexp_extract_all(body, '[\pL\pM]')) AS n_letters,
           len(regexp_extract_all(body, '\p{{Lu}}')) AS n_capitals
    FROM parts LEFT JOIN covered USING (doc_id)),
judged AS (
    SELECT *, [n_words < 50, 2 * n_repeat_words > n_words, 10 * n_symbols > n_words,
               10 * n_dup_lines > 3 * n_lines, word_chars < 2 * n_words, word_chars > 12 * n_words,
               10 * n_letters < 6 * word_chars, 2 * n_capitals > n_letters,
               n_words < 4 * n_lines, 100 * n_finished < 12 * n_lines] AS fails,
           ['too_short', 'repeated_phrases', 'many_symbols', 'repeated_lines', 'short_words',
            'long_words', 'few_letters', 'shouting'] AS enforced
    FROM measured)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       fails[1] OR fails[2] AS base_failed,
       NOT list_contains(fails[:8], true) AS kept,
       list_sum([fails[i + 1]::INT << i FOR i IN range(10)])::BIGINT AS failure_bits,
       2 AS policy_version,
       coalesce(array_to_string([enforced[i] FOR i IN range(1, 9) IF fails[i]], ','), '') AS reasons
FROM judged
"""

TEXT_DUPLICATES = f"""
WITH RECURSIVE placed AS (
    SELECT doc_id, len(words) AS n, generate_subscripts(words, 1) AS place, unnest(words) AS word
    FROM (SELECT doc_id, {_WORDS_SQL.format(text=_LOWER_TEXT_SQL)} AS words FROM documents)),
shingles AS (
    SELECT DISTINCT doc_id,
           concat_ws(' ', word, lead(word, 1) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w)
               AS shingle
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n - 3, 1)),
members AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.one)
SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = reached.doc_id) AS n_shingles,
       min(other) AS component_id
FROM reached GROUP BY doc_id
"""

UNIGRAM_LIKELIHOODS = f"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append({_WORDS_SQL.format(text=_LOWER_TEXT_SQL)}, ' end')) AS token
    FROM documents),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT sum(c)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, count(*) AS n_tokens, count(c) AS n_known, (SELECT n FROM totals) AS train_tokens,
       sum(log10((coalesce(c, 0) + 0.1) / (SELECT n + 0.1 * (v + 1) FROM totals))) AS base_score
FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id
"""
