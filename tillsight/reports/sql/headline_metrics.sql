FROM (
    SELECT
        count(*)::DOUBLE AS "Payment attempts",
        (count(*) FILTER (approved_flag = 1))::DOUBLE AS "Approved payments",
        (count(*) FILTER (declined_flag = 1))::DOUBLE AS "Declined payments",
        coalesce(sum(approved_amount), 0)::DOUBLE AS "Approved volume",
        "Approved payments" / nullif("Payment attempts", 0) AS "Approval rate",
        coalesce(sum(confirmed_fraud), 0)::DOUBLE AS "Confirmed fraud cases",
        "Confirmed fraud cases" / nullif("Approved payments", 0) AS "Fraud rate",
        count(dispute_id)::DOUBLE AS "Disputes",
        "Disputes" / nullif("Approved payments", 0) AS "Dispute rate",
        coalesce(sum(gross_processing_revenue), 0)::DOUBLE AS "Gross processing revenue"
    FROM (${payment_analysis})
) UNPIVOT INCLUDE NULLS (metric_value FOR metric_name IN (COLUMNS(*)))
