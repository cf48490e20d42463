"""DuckDB SQL stating what the friend-graph queries return.

Each constant is a complete query over the stored tables registered as views
by name (``friend_lines``, ``members``).  They are written the direct way --
lists are exploded and compared pair by pair -- to check the Spark plans on
small tables, not to run at scale.
"""

# Parsed adjacency: lines with exactly two tab fields (trailing empty fields
# dropped) whose owner and comma-separated items are all 64-bit ids.
ADJACENCY_CTE = r"""
adj_s AS (
  SELECT line, regexp_replace(line, '\t+$', '') AS s FROM friend_lines
),
adj_c AS (
  SELECT line,
         length(s) - length(replace(s, chr(9), '')) AS tabs,
         split_part(s, chr(9), 1) AS owner,
         regexp_replace(split_part(s, chr(9), 2), ',+$', '') AS lst
  FROM adj_s
),
adj_g AS (
  SELECT line, owner, lst, tabs = 1 AS two,
         tabs = 1
         AND regexp_full_match(owner, '[0-9]+') AND TRY_CAST(owner AS BIGINT) IS NOT NULL
         AND (lst = '' OR (regexp_full_match(lst, '[0-9]+(,[0-9]+)*')
              AND list_bool_and(list_transform(string_split(lst, ','), lambda x: TRY_CAST(x AS BIGINT) IS NOT NULL))))
         AS good
  FROM adj_c
),
adj AS (
  SELECT CAST(owner AS BIGINT) AS user_id,
         CASE WHEN lst = '' THEN CAST([] AS BIGINT[])
              ELSE list_transform(string_split(lst, ','), lambda x: CAST(x AS BIGINT)) END AS friends
  FROM adj_g WHERE good
),
listed AS (
  SELECT DISTINCT user_id, f AS friend_id FROM (SELECT user_id, unnest(friends) AS f FROM adj)
),
edges AS (
  SELECT DISTINCT least(user_id, friend_id) AS user1, greatest(user_id, friend_id) AS user2
  FROM listed WHERE user_id <> friend_id
),
nbr AS (
  SELECT user1 AS u, user2 AS v FROM edges UNION ALL SELECT user2 AS u, user1 AS v FROM edges
),
degrees AS (
  SELECT u AS user_id, count(*) AS degree FROM nbr GROUP BY u
),
edge_common AS (
  SELECT e.user1, e.user2,
         (SELECT count(*) FROM nbr a JOIN nbr b ON a.v = b.v WHERE a.u = e.user1 AND b.u = e.user2) AS common
  FROM edges e
)
"""


def _with(body: str) -> str:
    return "WITH " + ADJACENCY_CTE.strip() + "\n" + body


READ_ADJACENCY_SQL = _with("SELECT user_id, friends FROM adj")

REJECTED_FRIEND_LINES_SQL = _with(
    "SELECT line, CASE WHEN two THEN 'rejected' ELSE 'skipped' END AS kind FROM adj_g WHERE NOT good"
)

FRIEND_EDGES_SQL = _with("SELECT user_id, friend_id FROM listed")

FRIEND_PAIRS_SQL = _with("""
SELECT least(user_id, friend_id) AS user1, greatest(user_id, friend_id) AS user2,
       (count(*) = 2 OR least(user_id, friend_id) = greatest(user_id, friend_id)) AS both_sides
FROM listed GROUP BY 1, 2
""")

ONE_SIDED_FRIENDSHIPS_SQL = _with("""
SELECT l.user_id, l.friend_id FROM listed l
WHERE l.user_id <> l.friend_id
  AND NOT EXISTS (SELECT 1 FROM listed r WHERE r.user_id = l.friend_id AND r.friend_id = l.user_id)
""")

USER_DEGREES_SQL = _with("""
SELECT a.user_id, count(*) AS lines, sum(len(a.friends)) AS listed,
       coalesce(max(d.degree), 0) AS friends
FROM adj a LEFT JOIN degrees d ON a.user_id = d.user_id
GROUP BY a.user_id
""")

DEGREE_DISTRIBUTION_SQL = _with("SELECT degree, count(*) AS users FROM degrees GROUP BY degree")

TRIANGLE_COUNT_SQL = _with("""
SELECT CAST(count(*) AS BIGINT) AS triangles
FROM edges a JOIN edges b ON a.user2 = b.user1 JOIN edges c ON c.user1 = a.user1 AND c.user2 = b.user2
""")

TRIANGLES_PER_USER_SQL = _with("""
SELECT d.user_id, CAST(count(t.a) AS BIGINT) AS triangles
FROM degrees d LEFT JOIN (
  SELECT a.user1 AS a, a.user2 AS b, b.user2 AS c
  FROM edges a JOIN edges b ON a.user2 = b.user1 JOIN edges c ON c.user1 = a.user1 AND c.user2 = b.user2
) t ON d.user_id IN (t.a, t.b, t.c)
GROUP BY d.user_id
""")

CLUSTERING_COEFFICIENTS_SQL = _with("""
SELECT d.user_id, d.degree, CAST(count(t.a) AS BIGINT) AS triangles,
       CASE WHEN d.degree >= 2 THEN 2.0 * count(t.a) / (d.degree * (d.degree - 1)) END AS coefficient
FROM degrees d LEFT JOIN (
  SELECT a.user1 AS a, a.user2 AS b, b.user2 AS c
  FROM edges a JOIN edges b ON a.user2 = b.user1 JOIN edges c ON c.user1 = a.user1 AND c.user2 = b.user2
) t ON d.user_id IN (t.a, t.b, t.c)
GROUP BY d.user_id, d.degree
""")

MUTUAL_COUNT_HISTOGRAM_SQL = _with("SELECT common, count(*) AS edges FROM edge_common GROUP BY common")

MUTUAL_FRIEND_SETS_SQL = _with("""
SELECT e.user1, e.user2,
       coalesce((SELECT list(a.v ORDER BY a.v) FROM nbr a JOIN nbr b ON a.v = b.v
                 WHERE a.u = e.user1 AND b.u = e.user2), CAST([] AS BIGINT[])) AS common
FROM edges e
""")

CLOSEST_FRIENDS_PER_USER_SQL = _with("""
SELECT user_id, CAST(rank AS INTEGER) AS rank, friend_id, common FROM (
  SELECT user_id, friend_id, common,
         row_number() OVER (PARTITION BY user_id ORDER BY common DESC, friend_id) AS rank
  FROM (SELECT user1 AS user_id, user2 AS friend_id, common FROM edge_common
        UNION ALL SELECT user2, user1, common FROM edge_common)
) WHERE rank <= 3
""")

JACCARD_TOP_PAIRS_SQL = _with("""
SELECT CAST(row_number() OVER (ORDER BY jaccard DESC, user1, user2) AS INTEGER) AS rank, user1, user2, jaccard
FROM (
  SELECT c.user1, c.user2, c.common / (d1.degree + d2.degree - c.common) AS jaccard
  FROM edge_common c JOIN degrees d1 ON d1.user_id = c.user1 JOIN degrees d2 ON d2.user_id = c.user2
)
ORDER BY jaccard DESC, user1, user2 LIMIT 100
""")

PAIR_PROFILES_SQL = _with("""
SELECT c.user1, c.user2, c.common,
       m1.firstname AS user1_firstname, m1.lastname AS user1_lastname, m1.address AS user1_address,
       m2.firstname AS user2_firstname, m2.lastname AS user2_lastname, m2.address AS user2_address
FROM edge_common c JOIN members m1 ON m1.user_id = c.user1 JOIN members m2 ON m2.user_id = c.user2
""")

MEMBERS_WITHOUT_FRIENDS_SQL = _with(
    "SELECT DISTINCT user_id FROM members WHERE user_id NOT IN (SELECT user_id FROM degrees)"
)

FRIENDS_WITHOUT_PROFILES_SQL = _with(
    "SELECT user_id FROM degrees WHERE user_id NOT IN (SELECT user_id FROM members)"
)

DUPLICATE_PROFILES_SQL = """
SELECT r.user_id, r.rows, v.versions FROM
  (SELECT user_id, count(*) AS rows FROM members GROUP BY user_id HAVING count(*) >= 2) r
  JOIN (SELECT user_id, count(*) AS versions FROM
          (SELECT DISTINCT user_id, firstname, lastname, address FROM members) GROUP BY user_id) v
  USING (user_id)
"""

# Lists filed under each pair, by their text; value counts per filed list.
FILED_LISTS_CTE = r""",
filed AS (
  SELECT DISTINCT least(user_id, f) AS user1, greatest(user_id, f) AS user2,
         array_to_string(friends, ',') AS lid, friends
  FROM (SELECT user_id, friends, unnest(friends) AS f FROM adj)
),
filed_counts AS (
  SELECT user1, user2, lid, x, count(*) AS cnt
  FROM (SELECT user1, user2, lid, unnest(friends) AS x FROM filed)
  GROUP BY user1, user2, lid, x
),
filed_k AS (
  SELECT user1, user2, count(*) AS k FROM filed GROUP BY user1, user2
)
"""

MUTUAL_FRIENDS_ALL_SQL = (
    "WITH " + ADJACENCY_CTE.strip() + FILED_LISTS_CTE + """
SELECT k.user1, k.user2, CAST(coalesce(s.total, 0) AS BIGINT) AS count
FROM filed_k k LEFT JOIN (
  SELECT user1, user2, sum(m) AS total FROM (
    SELECT c.user1, c.user2, c.x, min(c.cnt) AS m, count(*) AS lists
    FROM filed_counts c GROUP BY c.user1, c.user2, c.x
  ) v JOIN filed_k k2 USING (user1, user2)
  WHERE v.lists = k2.k
  GROUP BY user1, user2
) s USING (user1, user2)
""")

MUTUAL_FRIENDS_PAIRED_SQL = "WITH " + ADJACENCY_CTE.strip() + FILED_LISTS_CTE + """
SELECT DISTINCT p.user1, p.user2, CAST(coalesce(s.total, 0) AS BIGINT) AS count
FROM (SELECT a.user1, a.user2, a.lid AS la, b.lid AS lb FROM filed a JOIN filed b
        ON a.user1 = b.user1 AND a.user2 = b.user2 AND a.lid <> b.lid) p
LEFT JOIN (
  SELECT a.user1, a.user2, a.lid AS la, b.lid AS lb, sum(least(a.cnt, b.cnt)) AS total
  FROM filed_counts a JOIN filed_counts b
    ON a.user1 = b.user1 AND a.user2 = b.user2 AND a.x = b.x AND a.lid <> b.lid
  GROUP BY 1, 2, 3, 4
) s USING (user1, user2, la, lb)
"""


def _top_pairs(counts_sql: str) -> str:
    body = counts_sql.split("\nSELECT", 1)
    head, select = body[0], "SELECT" + body[1]
    return head + """,
pair_counts AS (""" + select + """),
best AS (
  SELECT *, row_number() OVER (ORDER BY count DESC, user1, user2) AS rn
  FROM pair_counts ORDER BY count DESC, user1, user2 LIMIT 10
)
SELECT b.count,
       m1.firstname AS user1_firstname, m1.lastname AS user1_lastname, m1.address AS user1_address,
       m2.firstname AS user2_firstname, m2.lastname AS user2_lastname, m2.address AS user2_address
FROM best b JOIN members m1 ON m1.user_id = b.user1 JOIN members m2 ON m2.user_id = b.user2
ORDER BY b.rn
"""


TOP_PAIRS_ALL_SQL = _top_pairs(MUTUAL_FRIENDS_ALL_SQL)
TOP_PAIRS_PAIRED_SQL = _top_pairs(MUTUAL_FRIENDS_PAIRED_SQL)

_TWO_STEPS = """
SELECT a.u AS user_id, b.v AS candidate_id, count(*) AS common
FROM nbr a JOIN nbr b ON b.u = a.v
WHERE a.u <> b.v AND NOT EXISTS (SELECT 1 FROM nbr f WHERE f.u = a.u AND f.v = b.v)
GROUP BY 1, 2
"""

SECOND_DEGREE_COUNTS_SQL = _with(f"""
SELECT d.user_id, count(t.user_id) AS second_degree
FROM degrees d LEFT JOIN ({_TWO_STEPS}) t ON t.user_id = d.user_id GROUP BY 1
""")

FRIEND_RECOMMENDATIONS_SQL = _with(f"""
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY common DESC, candidate_id) AS INTEGER) AS rank,
       candidate_id, common
FROM ({_TWO_STEPS}) QUALIFY rank <= 10
""")
