-- Runs of one to three words by how far the mean rating of their reviews lies from that of all.
WITH r AS (
  SELECT CASE WHEN starts_with(lower(trim(language, E' \t\n\r')), 'vi') THEN 'vi'
              WHEN starts_with(lower(trim(language, E' \t\n\r')), 'en') THEN 'en' END AS lexicon, rating,
         trim(regexp_replace(lower(text), '[^\p{L}\p{N}_]+', ' ', 'g')) AS t
  FROM review_sheet WHERE rating IS NOT NULL AND text IS NOT NULL),
means AS (SELECT lexicon, avg(rating) AS mean FROM r WHERE lexicon IS NOT NULL GROUP BY lexicon),
w AS (SELECT lexicon, rating, string_split(t, ' ') AS w FROM r WHERE lexicon IS NOT NULL AND t <> ''),
terms AS (
  SELECT lexicon, rating, unnest(list_distinct(flatten([
    w, [w[i] || ' ' || w[i + 1] for i in range(1, len(w))],
    [w[i] || ' ' || w[i + 1] || ' ' || w[i + 2] for i in range(1, len(w) - 1)]]))) AS term FROM w),
known AS (
  SELECT 'en' AS lexicon, trim(regexp_replace(lower(term), '[^\p{L}\p{N}_]+', ' ', 'g')) AS term FROM en_lexicon
  UNION ALL SELECT 'vi', unnest(['tốt', 'tuyệt', 'tuyệt vời', 'đẹp', 'thuận tiện', 'ngon', 'rõ ràng', 'dễ chịu',
    'thoải mái', 'thân thiện', 'tệ', 'kém', 'dở', 'bẩn', 'đắt', 'không tốt', 'tồi', 'ồn', 'chậm', 'không hài lòng'])),
counts AS (
  SELECT lexicon, term, count(*) AS reviews, avg(rating) AS average_rating FROM terms
  WHERE (lexicon, term) NOT IN (SELECT (lexicon, term) FROM known) GROUP BY lexicon, term),
weighted AS (
  SELECT lexicon, term, reviews, average_rating, (average_rating - mean) * sqrt(reviews) AS strength
  FROM counts JOIN means USING (lexicon))
SELECT lexicon, CASE WHEN strength > 0 THEN 'positive' ELSE 'negative' END AS side,
       row_number() OVER (PARTITION BY lexicon, strength > 0 ORDER BY abs(strength) DESC, term) AS rank,
       term, reviews, average_rating, strength
FROM weighted WHERE strength <> 0 QUALIFY rank <= 100
