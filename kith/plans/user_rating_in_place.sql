-- Mean stars per reviewer over reviews of businesses whose address contains
-- the place (case-insensitive substring).  Every matching business row joins
-- every review of its id, so a repeated business row weights its reviews
-- twice.  Stars are text; only plain decimal numbers enter the mean.
WITH place_businesses AS (
  SELECT business_id
  FROM businesses
  WHERE contains(upper(full_address), upper(:place))
),
rated AS (
  SELECT user_id, business_id, regexp_replace(stars, '^\\s+|\\s+$', '') AS stars_text
  FROM reviews
  WHERE user_id IS NOT NULL
)
SELECT r.user_id AS user_id,
       avg(CASE WHEN r.stars_text RLIKE '^[0-9]+(\\.[0-9]+)?$'
                THEN try_cast(r.stars_text AS DOUBLE) END) AS average
FROM place_businesses b
JOIN rated r ON b.business_id = r.business_id
WHERE r.stars_text RLIKE '^[0-9]+(\\.[0-9]+)?$'
GROUP BY r.user_id
