WITH c AS (
  SELECT *, count(*) OVER (PARTITION BY setid, number, numbervariant, name, year, theme, themegroup, subtheme,
      category, rating, reviewcount, packagingtype, availability, instructionscount, tags, urlretailpricecheckpln,
      us_retailprice, uk_retailprice, ca_retailprice, de_retailprice, pl_retailprice, pricemonthpln, status,
      urlretailpricehistorypln, pieces, minifigs, ownedby, wantedby, minage, maxage, released, lastupdated,
      us_datefirstavailable, us_datelastavailable, uk_datefirstavailable, uk_datelastavailable,
      ca_datefirstavailable, ca_datelastavailable, de_datefirstavailable, de_datelastavailable, date) AS copies
  FROM price_records
), r AS (
  SELECT setid, number, date, list_sort(list_filter([
      CASE WHEN number IS NULL OR regexp_full_match(number, '\s*') THEN 'missing_number' END,
      CASE WHEN lastupdated IS NULL THEN 'missing_last_updated' END,
      CASE WHEN coalesce(us_retailprice <= 0, false) OR coalesce(uk_retailprice <= 0, false)
             OR coalesce(ca_retailprice <= 0, false) OR coalesce(de_retailprice <= 0, false)
             OR coalesce(pl_retailprice <= 0, false) THEN 'non_positive_price' END,
      CASE WHEN copies > 1 THEN 'repeated_row' END], lambda x: x IS NOT NULL)) AS reasons
  FROM c
)
SELECT * FROM r WHERE len(reasons) > 0
