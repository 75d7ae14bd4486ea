-- Vietnamese lexicon score of each live winner declaring a vi... language.
WITH lex(term, w) AS (VALUES ('tốt', 10), ('tuyệt', 12), ('tuyệt vời', 15), ('đẹp', 8), ('thuận tiện', 8),
     ('ngon', 7), ('rõ ràng', 5), ('dễ chịu', 10), ('thoải mái', 10), ('thân thiện', 12), ('tệ', -10),
     ('kém', -8), ('dở', -7), ('bẩn', -12), ('đắt', -8), ('không tốt', -10), ('tồi', -12), ('ồn', -6),
     ('chậm', -5), ('không hài lòng', -10)),
ev AS (SELECT DISTINCT * FROM review_feed),
wid AS (SELECT review_id, arg_max(feed_id, (arrived_at, feed_id)) AS feed_id FROM ev GROUP BY review_id),
win AS (SELECT ev.* FROM ev JOIN wid USING (review_id, feed_id)),
r AS (SELECT review_id, feed_id, trim(regexp_replace(lower(coalesce(text, '')), '[^\p{L}\p{N}_]+', ' ', 'g')) AS t
      FROM win WHERE NOT deleted AND starts_with(lower(trim(language, E' \t\n\r')), 'vi')),
s AS (SELECT r.review_id, sum(CASE WHEN r.t = '' THEN 0 ELSE
             lex.w * ((CASE WHEN contains(r.t, lex.term) THEN 1 ELSE 0 END)
                      + len(list_filter(string_split(r.t, ' '), lambda x: x = lex.term))) END) AS tenths
      FROM r, lex GROUP BY r.review_id)
SELECT r.review_id, r.feed_id AS applied_feed_id, round(greatest(-1.0, least(1.0, s.tenths / 30.0)), 3) AS vi_score
FROM r JOIN s USING (review_id)
