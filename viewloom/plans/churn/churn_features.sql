-- The churn training table without leakage.
-- uses: known_spells as spells, spell_features
SELECT * FROM spell_features
