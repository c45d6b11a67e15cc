-- Every distinct report day of the device facts with calendar month, quarter and year,
-- fiscal quarter (April-June 1 to January-March 4), its Q label, fiscal year and English
-- month name.
SELECT d AS date,
       CAST(month(d) AS INT) AS month,
       CAST(quarter(d) AS INT) AS quarter,
       CAST(quarter(d - INTERVAL 3 MONTH) AS INT) AS fiscal_quarter,
       'Q' || CAST(quarter(d - INTERVAL 3 MONTH) AS VARCHAR) AS fiscal_quarter_label,
       CAST(year(d - INTERVAL 3 MONTH) AS INT) AS fiscal_year,
       upper(strftime(d, '%b')) AS monthname,
       CAST(year(d) AS INT) AS year
FROM (SELECT DISTINCT dsrdate AS d FROM dsrsecauto)
