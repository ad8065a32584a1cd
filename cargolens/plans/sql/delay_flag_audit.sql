-- Lines per stored delay-flag pair, whether the pair agrees, and mismatches with the flag recomputed from days.
SELECT is_delayed, late_delivery_risk, count(*) AS lines,
       coalesce(is_delayed = late_delivery_risk, false) AS agrees,
       count(*) FILTER (WHERE is_delayed IS DISTINCT FROM
                        CASE WHEN actual_ship_days > scheduled_ship_days THEN 1 ELSE 0 END) AS recomputed_mismatch
FROM fact_orders GROUP BY is_delayed, late_delivery_risk
