-- uses: identity_periods
SELECT * FROM identity_periods
