SELECT row_number() OVER (ORDER BY price DESC, item_id) AS place,
       item_id, snapshot_date, listing_title, category, price, item_condition, seller_location
FROM listings
WHERE snapshot_date = (SELECT max(snapshot_date) FROM listings)
QUALIFY place <= 10
