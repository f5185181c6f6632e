-- Each movement with the running total of its item's receipts or sales.
SELECT *, sum(qty) OVER (PARTITION BY goods_id, kind ORDER BY ts, ref_id, line_no)::BIGINT AS up_to
FROM ({movements})
