-- Vietnamese lexicon score of every review text (substring plus token matches, in tenths).
WITH lex(term, w) AS (VALUES ('tốt', 10), ('tuyệt', 12), ('tuyệt vời', 15), ('đẹp', 8), ('thuận tiện', 8),
     ('ngon', 7), ('rõ ràng', 5), ('dễ chịu', 10), ('thoải mái', 10), ('thân thiện', 12), ('tệ', -10),
     ('kém', -8), ('dở', -7), ('bẩn', -12), ('đắt', -8), ('không tốt', -10), ('tồi', -12), ('ồn', -6),
     ('chậm', -5), ('không hài lòng', -10)),
r AS (SELECT row_number() OVER () AS rn, id, text,
             trim(regexp_replace(lower(text), '[^\p{L}\p{N}_]+', ' ', 'g')) AS t FROM review_sheet),
s AS (SELECT r.rn, sum(CASE WHEN r.t IS NULL OR r.t = '' THEN 0 ELSE
             lex.w * ((CASE WHEN contains(r.t, lex.term) THEN 1 ELSE 0 END)
                      + len(list_filter(string_split(r.t, ' '), lambda x: x = lex.term))) END) AS tenths
      FROM r, lex GROUP BY r.rn)
SELECT r.id AS review_id, r.text, CAST(s.tenths AS BIGINT) AS vi_tenths,
       round(greatest(-1.0, least(1.0, s.tenths / 30.0)), 3) AS vi_score
FROM r JOIN s USING (rn)
