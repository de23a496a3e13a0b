-- The legacy churn table, which sees past the cutoff.
-- uses: all_pairings as spells, spell_features
SELECT * FROM spell_features
