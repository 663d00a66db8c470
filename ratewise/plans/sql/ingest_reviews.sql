{valid}
SELECT * FROM valid
