-- Staged current-year terms.
SELECT abbreviation, yearid, name, firstday, lastday FROM school_terms WHERE yearid >= 33
