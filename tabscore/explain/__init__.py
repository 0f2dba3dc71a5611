"""Model explainability: global feature importances and per-row feature contributions."""
