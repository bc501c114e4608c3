WITH layouts(entity, required) AS (
    VALUES
        ('merchants', [
            'merchant_id', 'merchant_name', 'industry', 'merchant_country', 'onboarding_date',
            'merchant_size', 'risk_category', 'platform_type', 'reserve_rate',
            'expected_monthly_volume'
        ]),
        ('customers', [
            'customer_id', 'customer_country', 'account_created_at', 'customer_segment',
            'historical_orders', 'historical_chargebacks', 'email_age_days', 'usual_device_id',
            'lifetime_value'
        ]),
        ('payments', [
            'payment_id', 'transaction_timestamp', 'merchant_id', 'customer_id', 'amount',
            'currency', 'processing_fee', 'payment_method', 'card_type', 'card_network',
            'issuer_country', 'billing_country', 'ip_country', 'device_type', 'device_id',
            'is_new_device', 'is_new_customer', 'is_cross_border', 'country_mismatch_flag',
            'velocity_1h', 'authentication_used', 'authentication_result', 'risk_score',
            'decision', 'authorisation_status', 'decline_reason', 'confirmed_fraud', 'refund_status'
        ]),
        ('disputes', [
            'dispute_id', 'payment_id', 'dispute_date', 'dispute_reason', 'disputed_amount',
            'dispute_fee', 'dispute_status', 'resolution_date', 'recovered_amount',
            'net_dispute_loss'
        ])
), headers AS (
    SELECT
        *,
        list_transform(
            string_split(line_text, ','), lambda name: if(name LIKE '"%"', name[2:-2], name)
        ) AS given
    FROM csv_lines JOIN layouts USING (entity)
    WHERE line_number = 1
)
SELECT
    file_name,
    entity,
    len(given)::INT AS column_count,
    list_filter(required, lambda name: NOT list_contains(given, name)) AS missing_columns,
    list_filter(given, lambda name: NOT list_contains(required, name)) AS unexpected_columns,
    given = required AS layout_matches,
    (SELECT count(*) - 1 FROM csv_lines WHERE file_name = headers.file_name) AS data_lines
FROM headers
