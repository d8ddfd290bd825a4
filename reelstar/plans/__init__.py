"""Jobs built from the operators: warehouse build, audits, reports, refresh, upsert and model."""
