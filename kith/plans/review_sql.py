"""DuckDB SQL stating what the venue and review queries return.

Each constant is a complete query over the stored tables registered as views
by name (``venues``, ``reviews``).  Timestamps are compared in UTC.
"""

# Stars that parse: trimmed text that is a plain decimal number.
_STARS = r"regexp_replace(stars, '^\s+|\s+$', '', 'g')"
PARSED_STARS = (
    f"CASE WHEN regexp_full_match({_STARS}, '[0-9]+(\\.[0-9]+)?') THEN CAST({_STARS} AS DOUBLE) END"
)
IN_PALO_ALTO = "contains(upper(full_address), upper('Palo Alto'))"
CATEGORIES = (
    "CASE WHEN regexp_full_match(categories, 'List\\((.*)\\)') "
    "THEN list_filter(string_split(regexp_extract(categories, '^List\\((.*)\\)$', 1), ', '), lambda x: x <> '') "
    "ELSE CAST([] AS VARCHAR[]) END"
)
ZIP = "CASE WHEN regexp_matches(full_address, ' [0-9]{5}$') THEN right(full_address, 5) END"
RATED = f"(SELECT review_id, user_id, business_id, {PARSED_STARS} AS r, posted_at, loaded_at FROM reviews)"

READ_REVIEWS_SQL = (
    f"SELECT review_id, user_id, business_id, {PARSED_STARS} AS stars, posted_at, loaded_at FROM reviews"
)
REJECTED_REVIEWS_SQL = f"SELECT * FROM reviews WHERE ({PARSED_STARS}) IS NULL"
DISTINCT_VENUES_SQL = "SELECT DISTINCT business_id, full_address, categories FROM venues"
VENUE_CONFLICTS_SQL = """
SELECT v.business_id, v.versions, r.rows FROM
  (SELECT business_id, count(*) AS versions FROM
     (SELECT DISTINCT business_id, full_address, categories FROM venues) GROUP BY business_id) v
  JOIN (SELECT business_id, count(*) AS rows FROM venues GROUP BY business_id) r USING (business_id)
WHERE v.versions >= 2
"""
LATEST_REVIEWS_SQL = """
SELECT review_id, user_id, business_id, stars, posted_at, loaded_at FROM reviews
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) = 1
"""
FIRST_DELIVERIES_SQL = """
SELECT review_id, user_id, business_id, stars, posted_at, loaded_at FROM reviews
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY loaded_at) = 1
"""
UNLISTED_BUSINESS_REVIEWS_SQL = """
SELECT business_id, count(*) AS reviews FROM reviews r
WHERE NOT EXISTS (SELECT 1 FROM venues v WHERE v.business_id = r.business_id)
GROUP BY business_id
"""
DUPLICATE_REVIEW_IDS_SQL = """
SELECT a.review_id, a.rows, b.versions, a.loads FROM
  (SELECT review_id, count(*) AS rows, count(DISTINCT loaded_at) AS loads FROM reviews
   GROUP BY review_id HAVING count(*) >= 2) a
  JOIN (SELECT review_id, count(*) AS versions FROM
          (SELECT DISTINCT review_id, user_id, business_id, stars, posted_at FROM reviews)
        GROUP BY review_id) b USING (review_id)
"""
TOP_BUSINESSES_JOIN_FIRST_SQL = """
WITH c AS (SELECT business_id, count(*) AS number_rated FROM reviews GROUP BY business_id)
SELECT DISTINCT v.business_id, c.number_rated, v.full_address, v.categories
FROM venues v JOIN c USING (business_id)
ORDER BY number_rated DESC, business_id, full_address NULLS FIRST, categories NULLS FIRST
LIMIT 10
"""
TOP_BUSINESSES_LIMIT_FIRST_SQL = """
WITH c AS (SELECT business_id, count(stars) AS number_rated FROM reviews GROUP BY business_id
           ORDER BY number_rated DESC, business_id LIMIT 10)
SELECT DISTINCT v.business_id, v.full_address, v.categories, c.number_rated
FROM venues v JOIN c USING (business_id)
ORDER BY number_rated DESC, business_id, full_address NULLS FIRST, categories NULLS FIRST
"""
USER_RATING_IN_PLACE_SQL = f"""
SELECT r.user_id, avg(r.r) AS average
FROM venues v JOIN {RATED} r USING (business_id)
WHERE {IN_PALO_ALTO} AND r.r IS NOT NULL AND r.user_id IS NOT NULL
GROUP BY r.user_id
"""
PLACE_BUSINESS_RATINGS_SQL = f"""
SELECT business_id, count(*) AS n, avg(r) AS mean FROM {RATED} r
WHERE r IS NOT NULL AND business_id IN (SELECT business_id FROM venues WHERE {IN_PALO_ALTO})
GROUP BY business_id
"""
USER_RATING_IN_PLACE_DEDUP_SQL = f"""
SELECT user_id, avg(r) AS average, count(*) AS n FROM {RATED} r
WHERE r IS NOT NULL AND user_id IS NOT NULL
  AND business_id IN (SELECT business_id FROM venues WHERE {IN_PALO_ALTO})
GROUP BY user_id
"""
VENUES_IN_PLACE_SQL = f"SELECT business_id, full_address, categories FROM venues WHERE {IN_PALO_ALTO}"
BUSINESS_CATEGORIES = f"""(SELECT DISTINCT category, business_id FROM
  (SELECT unnest({CATEGORIES}) AS category, business_id FROM venues))"""
REVIEW_COUNTS = "(SELECT business_id, count(*) AS reviews FROM reviews GROUP BY business_id)"
TOP_BUSINESSES_PER_CATEGORY_SQL = f"""
SELECT category, CAST(rank AS INTEGER) AS rank, business_id, reviews FROM (
  SELECT c.category, c.business_id, coalesce(n.reviews, 0) AS reviews,
         row_number() OVER (PARTITION BY c.category ORDER BY coalesce(n.reviews, 0) DESC, c.business_id) AS rank
  FROM {BUSINESS_CATEGORIES} c LEFT JOIN {REVIEW_COUNTS} n USING (business_id)
) WHERE rank <= 3
"""
CATEGORY_REVIEW_COUNTS_SQL = f"""
SELECT c.category, count(*) AS venues, CAST(coalesce(sum(n.reviews), 0) AS BIGINT) AS reviews
FROM {BUSINESS_CATEGORIES} c LEFT JOIN {REVIEW_COUNTS} n USING (business_id)
GROUP BY c.category
"""
ZIP_REVIEW_COUNTS_SQL = f"""
SELECT z.zip, count(*) AS venues, CAST(coalesce(sum(n.reviews), 0) AS BIGINT) AS reviews
FROM (SELECT DISTINCT {ZIP} AS zip, business_id FROM venues WHERE ({ZIP}) IS NOT NULL) z
LEFT JOIN {REVIEW_COUNTS} n USING (business_id)
GROUP BY z.zip
"""
LATE_REVIEW_SHARE_SQL = """
SELECT CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS load_date, count(*) AS rows,
       count(*) FILTER (WHERE posted_at < loaded_at - INTERVAL 72 HOUR) AS late,
       count(*) FILTER (WHERE posted_at < loaded_at - INTERVAL 72 HOUR) / count(*) AS share
FROM reviews GROUP BY 1
"""
MONTHLY_BUSINESS_REVIEWS_SQL = """
SELECT business_id, CAST(date_trunc('month', CAST(posted_at AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS month,
       count(*) AS reviews
FROM reviews WHERE posted_at IS NOT NULL GROUP BY 1, 2
"""
DAILY_REVIEW_COUNTS_SQL = """
SELECT CAST(posted_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS reviews
FROM reviews WHERE posted_at IS NOT NULL GROUP BY 1
"""
BUSINESS_REVIEW_COUNTS_SQL = f"""
SELECT business_id, count(*) AS reviews, count(stars) AS rated, count({PARSED_STARS}) AS parsed
FROM reviews GROUP BY business_id
"""
BUSINESS_ROW_COUNTS_SQL = "SELECT business_id, count(*) AS reviews FROM reviews GROUP BY business_id"
BUSINESS_STAR_TOTALS_SQL = f"""
SELECT business_id, sum(r) AS total, count(*) AS n, sum(r) / count(*) AS mean
FROM {RATED} WHERE r IS NOT NULL GROUP BY business_id
"""
USER_MEAN_STARS_SQL = f"""
SELECT user_id, avg(r) AS average, count(*) AS n FROM {RATED}
WHERE r IS NOT NULL AND user_id IS NOT NULL GROUP BY user_id
"""
STAR_HISTOGRAM_PER_BUSINESS_SQL = f"""
SELECT business_id,
       count(*) FILTER (WHERE r = 1.0) AS stars_1, count(*) FILTER (WHERE r = 2.0) AS stars_2,
       count(*) FILTER (WHERE r = 3.0) AS stars_3, count(*) FILTER (WHERE r = 4.0) AS stars_4,
       count(*) FILTER (WHERE r = 5.0) AS stars_5
FROM {RATED} GROUP BY business_id
"""
TOP_RATED_BUSINESSES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY mean DESC, n DESC, business_id) AS INTEGER) AS rank, business_id, mean, n
FROM (SELECT business_id, avg(r) AS mean, count(*) AS n FROM {RATED}
      WHERE r IS NOT NULL AND business_id IN (SELECT business_id FROM venues)
      GROUP BY business_id HAVING count(*) >= 20)
ORDER BY mean DESC, n DESC, business_id LIMIT 10
"""
TOP_BUSINESSES_BY_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY reviews DESC, business_id) AS INTEGER) AS rank, business_id, reviews
FROM (SELECT business_id, count(*) AS reviews FROM reviews GROUP BY business_id)
ORDER BY reviews DESC, business_id LIMIT 10
"""
REVIEWER_ACTIVITY_SQL = """
SELECT user_id, count(*) AS reviews, count(DISTINCT business_id) AS businesses,
       min(posted_at) AS first_posted, max(posted_at) AS last_posted
FROM reviews WHERE user_id IS NOT NULL GROUP BY user_id
"""
RATING_BASELINE_BIASES_SQL = f"""
WITH t AS (SELECT user_id, business_id, r FROM {RATED} WHERE r IS NOT NULL AND user_id IS NOT NULL),
mu AS (SELECT avg(r) AS mu FROM t),
bi AS (SELECT business_id, sum(r - mu) / (25 + count(*)) AS b_i FROM t, mu GROUP BY business_id),
bu AS (SELECT t.user_id, sum(t.r - mu - bi.b_i) / (10 + count(*)) AS b_u
       FROM t JOIN bi USING (business_id), mu GROUP BY t.user_id)
SELECT p.user_id, p.business_id, mu + bi.b_i + bu.b_u AS predicted
FROM (SELECT DISTINCT user_id, business_id FROM t) p
  JOIN bi USING (business_id) JOIN bu USING (user_id), mu
"""
YEARLY_RATING_CHANGES_SQL = f"""
WITH latest AS (
  SELECT * FROM reviews QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) = 1
), yearly AS (
  SELECT business_id, CAST(year(posted_at AT TIME ZONE 'UTC') AS INT) AS year,
         count(*) AS ratings, avg({PARSED_STARS}) AS mean_stars
  FROM latest WHERE posted_at IS NOT NULL AND {PARSED_STARS} IS NOT NULL GROUP BY 1, 2
)
SELECT *, lag(mean_stars) OVER (PARTITION BY business_id ORDER BY year) AS previous_mean FROM yearly
"""
REVIEW_HISTORY_SQL = """
WITH deliveries AS (SELECT DISTINCT * FROM reviews),
marked AS (
  SELECT *, row_number() OVER w > 1
    AND user_id IS NOT DISTINCT FROM lag(user_id) OVER w AND business_id IS NOT DISTINCT FROM lag(business_id) OVER w
    AND stars IS NOT DISTINCT FROM lag(stars) OVER w AND posted_at IS NOT DISTINCT FROM lag(posted_at) OVER w AS same
  FROM deliveries WINDOW w AS (PARTITION BY review_id ORDER BY loaded_at)
)
SELECT review_id, CAST(row_number() OVER v AS INT) AS version, user_id, business_id, stars, posted_at,
       loaded_at AS valid_from, lead(loaded_at) OVER v AS valid_to
FROM marked WHERE NOT same WINDOW v AS (PARTITION BY review_id ORDER BY loaded_at)
"""

_OVERLAPS = """
WITH uses AS (SELECT DISTINCT business_id, user_id FROM reviews WHERE user_id IS NOT NULL),
sizes AS (SELECT business_id, count(*) AS n FROM uses GROUP BY 1),
pairs AS (
  SELECT a.business_id, b.business_id AS other_id, count(*) AS common
  FROM uses a JOIN uses b ON a.user_id = b.user_id AND a.business_id <> b.business_id GROUP BY 1, 2
),
scored AS (
  SELECT p.business_id, p.other_id, p.common, p.common / (s.n + o.n - p.common) AS overlap
  FROM pairs p JOIN sizes s ON s.business_id = p.business_id JOIN sizes o ON o.business_id = p.other_id
),
together AS (
  SELECT business_id, CAST(row_number() OVER (PARTITION BY business_id ORDER BY overlap DESC, other_id) AS INTEGER) AS rank,
         other_id, common, overlap
  FROM scored QUALIFY rank <= 5
)
"""

BUSINESSES_REVIEWED_TOGETHER_SQL = _OVERLAPS + "SELECT * FROM together"

RECOMMENDED_BUSINESSES_SQL = _OVERLAPS + """
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY votes DESC, best DESC, business_id) AS INTEGER) AS rank,
       business_id, votes, because_of
FROM (
  SELECT u.user_id, t.other_id AS business_id, count(*) AS votes, max(t.overlap) AS best,
         first(t.business_id ORDER BY t.overlap DESC, t.business_id) AS because_of
  FROM uses u JOIN together t ON t.business_id = u.business_id
  WHERE NOT EXISTS (SELECT 1 FROM uses own WHERE own.user_id = u.user_id AND own.business_id = t.other_id)
  GROUP BY 1, 2
)
QUALIFY rank <= 10
"""
RATINGS_AT_REVIEW_TIME_SQL = f"""
WITH deliveries AS (
  SELECT DISTINCT *, lead(loaded_at) OVER (PARTITION BY review_id ORDER BY loaded_at) AS replaced_at
  FROM (SELECT DISTINCT review_id, user_id, business_id, stars, {PARSED_STARS} AS r, posted_at, loaded_at FROM reviews)),
written AS (SELECT * FROM deliveries WHERE replaced_at IS NULL AND posted_at IS NOT NULL),
known AS (
  SELECT w.review_id, 'business' AS side, d.r FROM written w JOIN deliveries d ON d.business_id = w.business_id
  AND d.review_id <> w.review_id AND d.loaded_at < w.posted_at AND (d.replaced_at IS NULL OR d.replaced_at >= w.posted_at)
  UNION ALL
  SELECT w.review_id, 'reviewer', d.r FROM written w JOIN deliveries d ON d.user_id = w.user_id
  AND d.review_id <> w.review_id AND d.loaded_at < w.posted_at AND (d.replaced_at IS NULL OR d.replaced_at >= w.posted_at))
SELECT w.review_id, any_value(w.user_id), any_value(w.business_id), any_value(w.stars), any_value(w.posted_at),
       count(k.r) FILTER (side = 'business'), avg(k.r) FILTER (side = 'business'),
       count(k.r) FILTER (side = 'reviewer'), avg(k.r) FILTER (side = 'reviewer')
FROM written w LEFT JOIN known k USING (review_id) GROUP BY w.review_id
"""
REVIEW_BURSTS_SQL = f"""
WITH r AS (SELECT business_id, CAST(posted_at AT TIME ZONE 'UTC' AS DATE) AS day, {PARSED_STARS} AS r
           FROM ({LATEST_REVIEWS_SQL}) WHERE posted_at IS NOT NULL),
weeks AS (SELECT d.business_id, d.day, count(*) AS n
          FROM (SELECT DISTINCT business_id, day FROM r) d
          JOIN r ON r.business_id = d.business_id AND r.day BETWEEN d.day - 6 AND d.day GROUP BY 1, 2),
best AS (SELECT * FROM weeks QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY n DESC, day) = 1)
SELECT b.business_id, b.day, b.n, count(*),
       avg(r.r) FILTER (r.day BETWEEN b.day - 6 AND b.day), avg(r.r) FILTER (NOT r.day BETWEEN b.day - 6 AND b.day)
FROM best b JOIN r USING (business_id) GROUP BY 1, 2, 3
"""
