WITH RECURSIVE members AS (
  SELECT DISTINCT order_id, product_id FROM order_items
), edges AS MATERIALIZED (
  SELECT a.product_id, b.product_id AS neighbour, count(*) AS weight
  FROM members a JOIN members b ON a.order_id = b.order_id AND a.product_id <> b.product_id
  GROUP BY ALL
), nodes AS MATERIALIZED (
  SELECT product_id, count(*) AS neighbours, sum(weight)::BIGINT AS total_weight, count(*) OVER () AS node_count
  FROM edges
  GROUP BY product_id
), scores AS (
  SELECT product_id, 0 AS iteration, 1 / node_count AS score FROM nodes
  UNION ALL
  SELECT e.neighbour, s.iteration + 1, 0.15 / n.node_count + 0.85 * sum(s.score * e.weight / n.total_weight)
  FROM scores s JOIN nodes n USING (product_id) JOIN edges e USING (product_id)
  WHERE s.iteration < 10
  GROUP BY e.neighbour, s.iteration, n.node_count
)
SELECT product_id, neighbours, total_weight, score FROM nodes JOIN scores USING (product_id) WHERE iteration = 10
