-- Per Vietnamese lexicon term: rows containing it, equal tokens and total tenths.
WITH lex(term, weight_tenths) AS (VALUES ('tốt', 10), ('tuyệt', 12), ('tuyệt vời', 15), ('đẹp', 8),
     ('thuận tiện', 8), ('ngon', 7), ('rõ ràng', 5), ('dễ chịu', 10), ('thoải mái', 10), ('thân thiện', 12),
     ('tệ', -10), ('kém', -8), ('dở', -7), ('bẩn', -12), ('đắt', -8), ('không tốt', -10), ('tồi', -12),
     ('ồn', -6), ('chậm', -5), ('không hài lòng', -10)),
r AS (SELECT trim(regexp_replace(lower(text), '[^\p{L}\p{N}_]+', ' ', 'g')) AS t FROM review_sheet),
r2 AS (SELECT t FROM r WHERE t IS NOT NULL AND t <> ''),
h AS (SELECT lex.term, lex.weight_tenths,
             count(*) FILTER (WHERE contains(r2.t, lex.term)) AS substring_rows,
             coalesce(sum(len(list_filter(string_split(r2.t, ' '), lambda x: x = lex.term))), 0) AS token_hits
      FROM lex LEFT JOIN r2 ON true GROUP BY lex.term, lex.weight_tenths)
SELECT term, CAST(weight_tenths AS INTEGER) AS weight_tenths, substring_rows, CAST(token_hits AS BIGINT) AS token_hits,
       CAST(weight_tenths * (substring_rows + token_hits) AS BIGINT) AS tenths
FROM h
