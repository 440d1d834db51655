-- The screen's counts for every interval and threshold, each computed on its own.
-- uses: trade_ledger, usable_closes
WITH intervals AS (
    SELECT CAST(unnest(range(1, 15)) AS INTEGER) AS interval_days
), settings AS (
    SELECT interval_days, CAST(unnest(range(51)) AS INTEGER) AS threshold_pct FROM intervals
), following AS (
    SELECT src_pos, trans_acquired_disp_cd AS side, price_date - trans_date AS day_offset, close_price
    FROM trade_ledger
    JOIN usable_closes ON symbol = issuertradingsymbol AND price_date BETWEEN trans_date AND trans_date + 15
    WHERE side IN ('A', 'D') AND symbol <> ''
), spans AS (
    SELECT interval_days, side, arg_min(close_price, day_offset) AS base,
           max(close_price) AS high, min(close_price) AS low
    FROM following JOIN intervals ON day_offset <= interval_days + 1
    GROUP BY src_pos, interval_days, side
)
SELECT interval_days, threshold_pct, count(side) AS n_screened,
       count(*) FILTER (side = 'A' AND high * 100 > base * (100 + threshold_pct)) AS n_flagged_acquired,
       count(*) FILTER (side = 'D' AND low * (100 + threshold_pct) < base * 100) AS n_flagged_disposed
FROM settings LEFT JOIN spans USING (interval_days)
GROUP BY interval_days, threshold_pct
