SELECT business_id, segment,
  list_transform(coalesce(found, []), lambda value: if(value = segment, 1, 0)) AS indicators
FROM (
  SELECT business_id, customer_segments AS segment,
    (SELECT list_sort(list_distinct(list(customer_segments))) FROM clean_businesses) AS found
  FROM clean_businesses)
