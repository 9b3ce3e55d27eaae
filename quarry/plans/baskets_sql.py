"""Reference SQL (DuckDB dialect) for the basket jobs.

Each constant states what one job returns, over the input tables registered
as views under their own names.  They are brute-force definitions - explicit
self-joins for pairs and triples - used to check the Spark jobs.
"""

# Distinct baskets, items stripped of characters up to U+0020, empties dropped.
_ENTRIES = r"""
raw AS (SELECT DISTINCT basket_id, store_id, line FROM basket_lines),
entries AS (
  SELECT DISTINCT basket_id, item FROM (
    SELECT basket_id, regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS item
    FROM raw, unnest(string_split(line, ',')) AS t(x))
  WHERE item <> ''),
nb AS (SELECT count(DISTINCT basket_id) AS n FROM entries),
c1 AS (SELECT [item] AS items, count(*) AS freq FROM entries GROUP BY item),
c2 AS (SELECT [a.item, b.item] AS items, count(*) AS freq
       FROM entries a JOIN entries b ON a.basket_id = b.basket_id AND a.item < b.item
       GROUP BY a.item, b.item),
c3 AS (SELECT [a.item, b.item, c.item] AS items, count(*) AS freq
       FROM entries a JOIN entries b ON a.basket_id = b.basket_id AND a.item < b.item
       JOIN entries c ON a.basket_id = c.basket_id AND b.item < c.item
       GROUP BY a.item, b.item, c.item),
counts AS (SELECT * FROM c1 UNION ALL SELECT * FROM c2 UNION ALL SELECT * FROM c3)
"""

# Rules X => y over itemsets of 2-3 items; returns every candidate rule.
_RULES = r"""
subs AS (
  SELECT items AS itemset, freq AS itemset_freq, y AS removed, list_filter(items, lambda v: v <> y) AS antecedent
  FROM counts, unnest(items) AS t(y) WHERE len(items) >= 2),
rules AS (
  SELECT s.antecedent, s.removed AS consequent, a.freq AS antecedent_count, s.itemset_freq AS freq,
         s.itemset_freq / nb.n AS support, s.itemset_freq / a.freq AS confidence,
         (s.itemset_freq / a.freq) / (c.freq / nb.n) AS lift
  FROM subs s JOIN counts a ON a.items = s.antecedent JOIN c1 c ON c.items = [s.removed], nb)
"""

ITEMSET_COUNTS_SQL = (
    "WITH "
    + _ENTRIES
    + "SELECT items, CAST(len(items) AS INTEGER) AS size, freq, freq / nb.n AS support FROM counts, nb"
)

PAIR_COUNTS_SQL = (
    "WITH " + _ENTRIES + "SELECT items[1] AS item_a, items[2] AS item_b, freq, freq / nb.n AS support FROM c2, nb"
)

ITEMSET_SUBPATTERNS_SQL = (
    "WITH "
    + _ENTRIES
    + r""", s AS (SELECT items AS itemset, y AS removed, list_filter(items, lambda v: v <> y) AS antecedent, freq AS itemset_freq
     FROM counts, unnest(items) AS t(y) WHERE len(items) >= 2)
SELECT * FROM s"""
)

BASKET_SUBSETS_SQL = (
    "WITH "
    + _ENTRIES
    + r""", s1 AS (SELECT basket_id, [item] AS itemset FROM entries),
s2 AS (SELECT a.basket_id, [a.item, b.item] AS itemset FROM entries a JOIN entries b
       ON a.basket_id = b.basket_id AND a.item < b.item),
s3 AS (SELECT a.basket_id, [a.item, b.item, c.item] AS itemset FROM entries a
       JOIN entries b ON a.basket_id = b.basket_id AND a.item < b.item
       JOIN entries c ON a.basket_id = c.basket_id AND b.item < c.item)
SELECT basket_id, itemset, CAST(len(itemset) AS INTEGER) AS size
FROM (SELECT * FROM s1 UNION ALL SELECT * FROM s2 UNION ALL SELECT * FROM s3)"""
)

ASSOCIATION_RULES_SQL = (
    "WITH "
    + _ENTRIES
    + ","
    + _RULES
    + "SELECT rules.* FROM rules, nb WHERE freq >= ceil(0.004 * nb.n)"
)

MARKET_BASKET_RULES_SQL = (
    "WITH " + _ENTRIES + "," + _RULES + "SELECT * FROM rules WHERE freq >= 1 AND antecedent_count >= 2"
)

TOP_RULES_PER_CONSEQUENT_SQL = (
    "WITH "
    + _ENTRIES
    + ","
    + _RULES
    + r""", kept AS (SELECT rules.* FROM rules, nb WHERE freq >= ceil(0.004 * nb.n)),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY consequent
                   ORDER BY lift DESC, freq DESC, antecedent ASC) AS INTEGER) AS rank FROM kept)
SELECT * FROM ranked WHERE rank <= 5"""
)

TOP_BASKET_ITEMS_SQL = (
    "WITH "
    + _ENTRIES
    + r""", ranked AS (SELECT CAST(row_number() OVER (ORDER BY freq DESC, items[1] ASC) AS INTEGER) AS rank,
                   items[1] AS item, freq AS baskets, freq / nb.n AS share FROM c1, nb)
SELECT * FROM ranked WHERE rank <= 20"""
)

BASKET_SIZE_HISTOGRAM_SQL = (
    "WITH "
    + _ENTRIES
    + r""", sizes AS (SELECT r.basket_id, count(e.item) AS n FROM (SELECT DISTINCT basket_id FROM raw) r
                LEFT JOIN entries e ON e.basket_id = r.basket_id GROUP BY r.basket_id)
SELECT CAST(n AS INTEGER) AS n_items, count(*) AS baskets, count(*) / sum(count(*)) OVER () AS share
FROM sizes GROUP BY n"""
)

PARSE_BASKET_LINES_SQL = r"""
WITH raw AS (SELECT DISTINCT basket_id, store_id, purchased_at, line FROM basket_lines),
parsed AS (
  SELECT basket_id, store_id, purchased_at,
         list_sort(list_distinct(list_filter(
           list_transform(string_split(line, ','), lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')),
           lambda x: x <> ''))) AS items
  FROM raw)
SELECT basket_id, store_id, purchased_at, items, CAST(len(items) AS INTEGER) AS n_items FROM parsed
"""

# Frequent code sets of any size: baskets are first cut to codes that are
# frequent on their own (anti-monotonicity), then every subset of the cut
# basket is enumerated recursively and counted.
SKU_FREQUENT_ITEMSETS_SQL = r"""
WITH RECURSIVE raw AS (SELECT DISTINCT basket_id, line FROM sku_baskets),
entries AS (SELECT DISTINCT basket_id, x AS item FROM raw, unnest(string_split(line, ' ')) AS t(x) WHERE x <> ''),
nb AS (SELECT count(DISTINCT basket_id) AS n FROM entries),
frequent AS (SELECT item FROM entries, nb GROUP BY item, nb.n HAVING count(*) >= ceil(0.2 * nb.n)),
fe AS (SELECT e.basket_id, e.item FROM entries e JOIN frequent f ON f.item = e.item),
sub(basket_id, items, last) AS (
  SELECT basket_id, [item], item FROM fe
  UNION ALL
  SELECT s.basket_id, list_append(s.items, f.item), f.item
  FROM sub s JOIN fe f ON f.basket_id = s.basket_id AND f.item > s.last)
SELECT items, CAST(len(items) AS INTEGER) AS size, count(*) AS freq
FROM sub, nb GROUP BY items, nb.n HAVING count(*) >= ceil(0.2 * nb.n)
"""

# Frequent itemsets of any size, level by level (Apriori): each frequent set
# is extended by a later frequent item, counted over the baskets holding all
# of the set, and kept when it reaches ceil(0.01 * N).
_FREQUENT = r"""
RECURSIVE raw AS (SELECT DISTINCT basket_id, line FROM basket_lines),
entries AS (
  SELECT DISTINCT basket_id, item FROM (
    SELECT basket_id, regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS item
    FROM raw, unnest(string_split(line, ',')) AS t(x))
  WHERE item <> ''),
nb AS (SELECT count(DISTINCT basket_id) AS n, CAST(ceil(0.01 * count(DISTINCT basket_id)) AS BIGINT) AS m FROM entries),
f1 AS (SELECT item FROM entries, nb GROUP BY item, nb.m HAVING count(*) >= nb.m),
fe AS (SELECT e.basket_id, e.item FROM entries e SEMI JOIN f1 ON f1.item = e.item),
fs(items, last, freq, k) AS (
  SELECT [item], item, count(*), 1 FROM fe GROUP BY item
  UNION ALL
  SELECT c.items, c.last, c.freq, c.k FROM (
    SELECT list_append(s.items, e.item) AS items, e.item AS last, count(*) AS freq, s.k + 1 AS k
    FROM (SELECT DISTINCT items, last, k FROM fs) s
    JOIN fe b ON b.item = s.items[1]
    JOIN fe e ON e.basket_id = b.basket_id AND e.item > s.last
    WHERE (SELECT count(*) FROM fe x WHERE x.basket_id = b.basket_id AND list_contains(s.items, x.item)) = len(s.items)
    GROUP BY s.items, e.item, s.k) c, nb
  WHERE c.freq >= nb.m)
"""

BASKET_FREQUENT_ITEMSETS_SQL = (
    "WITH " + _FREQUENT + "SELECT items, CAST(len(items) AS INTEGER) AS size, freq, freq / nb.n AS support FROM fs, nb"
)

FREQUENT_ITEMSET_RULES_SQL = (
    "WITH "
    + _FREQUENT
    + r""", r AS (
  SELECT list_filter(s.items, lambda v: v <> y) AS antecedent, y AS consequent, s.freq
  FROM fs s, unnest(s.items) AS t(y) WHERE len(s.items) >= 2)
SELECT r.antecedent, r.consequent, r.freq, r.freq / nb.n AS support, r.freq / a.freq AS confidence,
       (r.freq / a.freq) / (c.freq / nb.n) AS lift
FROM r JOIN fs a ON a.items = r.antecedent JOIN fs c ON c.items = [r.consequent], nb
WHERE r.freq / a.freq >= 0.1"""
)

# Final state of the streaming per-product counts: baskets containing each item.
STREAM_BASKET_ITEM_COUNTS_SQL = "WITH " + _ENTRIES + "SELECT items[1] AS item, freq AS baskets FROM c1"

BASKET_RULES_BY_STORE_SQL = r"""
WITH raw AS (SELECT DISTINCT basket_id, store_id, line FROM basket_lines),
entries AS (
  SELECT DISTINCT basket_id, store_id, item FROM (
    SELECT basket_id, store_id, regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS item
    FROM raw, unnest(string_split(line, ',')) AS t(x))
  WHERE item <> ''),
nb AS (SELECT store_id, count(DISTINCT basket_id) AS n FROM entries GROUP BY store_id),
c1 AS (SELECT store_id, [item] AS items, count(*) AS freq FROM entries GROUP BY store_id, item),
c2 AS (SELECT a.store_id, [a.item, b.item] AS items, count(*) AS freq
       FROM entries a JOIN entries b ON a.basket_id = b.basket_id AND a.item < b.item GROUP BY a.store_id, a.item, b.item),
c3 AS (SELECT a.store_id, [a.item, b.item, c.item] AS items, count(*) AS freq
       FROM entries a JOIN entries b ON a.basket_id = b.basket_id AND a.item < b.item
       JOIN entries c ON a.basket_id = c.basket_id AND b.item < c.item GROUP BY a.store_id, a.item, b.item, c.item),
counts AS (SELECT * FROM c1 UNION ALL SELECT * FROM c2 UNION ALL SELECT * FROM c3),
subs AS (SELECT store_id, items AS itemset, freq AS itemset_freq, y AS consequent, list_filter(items, lambda v: v <> y) AS antecedent
         FROM counts, unnest(items) AS t(y) WHERE len(items) >= 2)
SELECT s.store_id, s.antecedent, s.consequent, a.freq AS antecedent_count, s.itemset_freq AS freq,
       s.itemset_freq / nb.n AS support, s.itemset_freq / a.freq AS confidence,
       (s.itemset_freq / a.freq) / (c.freq / nb.n) AS lift
FROM subs s JOIN counts a ON a.store_id = s.store_id AND a.items = s.antecedent
JOIN c1 c ON c.store_id = s.store_id AND c.items = [s.consequent]
JOIN nb ON nb.store_id = s.store_id
WHERE s.itemset_freq >= ceil(0.004 * nb.n)
"""

# Every rule is tried on every basket that holds its first item.
BASKET_RECOMMENDATIONS_SQL = (
    "WITH "
    + _ENTRIES
    + ","
    + _RULES
    + """, b AS MATERIALIZED (SELECT basket_id, list(item) AS items FROM entries GROUP BY basket_id),
kept AS MATERIALIZED (SELECT antecedent, consequent, confidence FROM rules, nb WHERE freq >= ceil(0.004 * nb.n)),
scores AS (SELECT basket_id, consequent AS item, max(confidence) AS confidence
           FROM entries e JOIN kept k ON k.antecedent[1] = e.item JOIN b USING (basket_id)
           WHERE list_has_all(items, antecedent) AND NOT list_contains(items, consequent) GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY basket_id ORDER BY confidence DESC, item) AS rank FROM scores)
SELECT basket_id, rank, item, confidence FROM ranked WHERE rank <= 3"""
)
