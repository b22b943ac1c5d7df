WITH budgets AS (
    SELECT DISTINCT ON (tenant_id) tenant_id, monthly_budget_usd,
        ifnull(discount, 0)::DECIMAL(5, 4) AS discount
    FROM tenant_budgets
    WHERE effective_from <= DATE '2025-02-16' AND ifnull(effective_to > DATE '2025-02-16', true)
    ORDER BY budget_id DESC
),
running AS (
    SELECT budgets.*, n,
        ifnull(sum(usd) FILTER (dayofmonth(day) <= n), 0) * (1 - discount) * greatest(n, 16) / 16
            AS total
    FROM budgets
    CROSS JOIN generate_series(1, 28) AS days(n)
    LEFT JOIN bill_items
        ON payer = budgets.tenant_id AND day BETWEEN DATE '2025-02-01' AND DATE '2025-02-16'
    GROUP BY budgets.tenant_id, monthly_budget_usd, discount, n
)
SELECT tenant_id, monthly_budget_usd, discount,
    any_value(total) FILTER (n = 16) AS month_to_date_usd,
    monthly_budget_usd - month_to_date_usd AS remaining_usd,
    any_value(total) FILTER (n = 28) AS projected_usd,
    make_date(2025, 2, min(n) FILTER (total > monthly_budget_usd)) AS run_out_date
FROM running
GROUP BY tenant_id, monthly_budget_usd, discount
