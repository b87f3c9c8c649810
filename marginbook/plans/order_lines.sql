-- The lines of each recent order's best record, with seller name and margin.
-- Parameters: as_of, a date, and days, how far back from it the window reaches.
WITH recent AS (
    SELECT * FROM orders WHERE date >= CAST(date_sub(:as_of, :days) AS timestamp_ntz)
),

-- An aggregate thins out a hot key before the shuffle. In a struct, null is the least value.
winners AS (
    SELECT max_by(struct(id, external_id, date, channel, seller_id, status),
                  struct(delivered_at, updated_at, ~id)) AS winner
    FROM recent
    GROUP BY external_id
),

-- Lines below the lowest recent id can join to nothing, so they need not be shuffled.
items AS (
    SELECT * FROM order_items WHERE order_id >= (SELECT min(id) FROM recent)
),

-- An order too large for one task is joined in 256 pieces. A sample of one column finds those with
-- about 500 lines or more. Beyond the heaviest, none can hold more than a thousandth of all lines.
large_orders AS (
    SELECT order_id AS large_id, count(*) AS hits
    FROM order_items TABLESAMPLE (1 PERCENT) REPEATABLE (0)
    GROUP BY order_id
    HAVING hits >= 5
    ORDER BY hits DESC, large_id
    LIMIT 1024
),

item_pieces AS (
    SELECT /*+ BROADCAST(large_orders) */ items.*,
           if(large_id IS NULL, 0, hash(sku, qty, revenue, cost, spark_partition_id()) & 255) AS piece
    FROM items LEFT JOIN large_orders ON large_id = order_id
),

large_pieces AS (
    SELECT large_id, explode(sequence(0, 255)) AS piece FROM large_orders
),

winner_pieces AS (
    SELECT /*+ BROADCAST(large_pieces) */ winner.*, coalesce(piece, 0) AS piece
    FROM winners LEFT JOIN large_pieces ON large_id = winner.id
)

SELECT item.order_id,
       winner.date,
       winner.channel,
       ifnull(seller.name, 'UNKNOWN_SELLER') AS seller,
       winner.external_id,
       item.sku,
       item.qty,
       item.revenue,
       item.cost,
       item.revenue - item.cost AS margin,
       winner.status
FROM winner_pieces AS winner
LEFT JOIN sellers AS seller ON seller.id = winner.seller_id
JOIN item_pieces AS item ON item.order_id = winner.id AND item.piece = winner.piece
