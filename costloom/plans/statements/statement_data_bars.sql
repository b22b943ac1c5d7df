-- The markup of a bar. Its two fields are width and label.
WITH bar(markup) AS (VALUES (
    '<div style="position:relative;height:20px;border-radius:4px;overflow:hidden;">'
    '<div style="position:absolute;width:{}%;height:100%;background:#FF3621;border-radius:4px;">'
    '</div><span style="position:absolute;width:100%;text-align:center;line-height:20px;'
    'font-weight:bold;color:#1B2733;">{}</span></div>'
))
SELECT statement_id, cost_usd, min_usd, max_usd,
    if(min_usd = max_usd, '--', format(
        markup,
        round((cost_usd - min_usd) / (max_usd - min_usd) * 100, 2)::VARCHAR,
        replace(format('{:,.2f}', cost_usd), '-0.00', '0.00')
    )) AS bar_html
FROM bar, (
    SELECT statement_id, usd AS cost_usd, min(usd) OVER () AS min_usd, max(usd) OVER () AS max_usd
    FROM costed
)
