-- Both basis rules side by side.
SELECT t.metric_basis AS table_basis, t.currency AS table_currency,
       r.report_basis, r.report_currency, t.metric_basis <> r.report_basis AS bases_differ
FROM table_basis t, report_basis r
