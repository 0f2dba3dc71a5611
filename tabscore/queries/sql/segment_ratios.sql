SELECT customer_segments AS segment, count(*) AS n_businesses,
  count(*) / (SELECT count(*) FROM businesses) AS share
FROM clean_businesses
WHERE customer_segments IS NOT NULL
GROUP BY customer_segments
