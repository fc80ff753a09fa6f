"""yearpanel: PySpark analytics for yearly panel data.

Wide uploads (one text cell per year) are cleaned into a long panel of
``country, country_code, indicator_name, indicator_code, continent, year, value`` and
analysed with Spark's own DataFrame functions: rankings, growth, group averages,
trends, sustained declines and shares.
"""
