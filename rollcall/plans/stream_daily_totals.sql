-- Final streaming totals equal the batch daily school totals.
SELECT date, school_abbrev, enrolled, present, absent, pct_present FROM ({attend_date_school})
