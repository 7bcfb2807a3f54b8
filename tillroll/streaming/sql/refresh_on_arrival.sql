-- However the files arrive, the tables end up as the batch job leaves them.
{{plans/kpi_job}}
