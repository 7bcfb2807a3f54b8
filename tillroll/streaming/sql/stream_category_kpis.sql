-- However the items are batched, the result is the batch report's.
{{reports/category_kpis}}
