"""Predictive models that complement the KPIs. Each trains on rows before a cutoff, holding out later rows."""
