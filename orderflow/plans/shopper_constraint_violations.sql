-- Customers against declared widths and code formats.
SELECT customer_num, rule FROM (
    SELECT customer_num, 'fname too long' AS rule FROM shoppers WHERE length(fname) > 15
    UNION ALL SELECT customer_num, 'lname too long' FROM shoppers WHERE length(lname) > 15
    UNION ALL SELECT customer_num, 'city too long' FROM shoppers WHERE length(city) > 15
    UNION ALL SELECT customer_num, 'company too long' FROM shoppers WHERE length(company) > 20
    UNION ALL SELECT customer_num, 'address1 too long' FROM shoppers WHERE length(address1) > 20
    UNION ALL SELECT customer_num, 'address2 too long' FROM shoppers WHERE length(address2) > 20
    UNION ALL SELECT customer_num, 'phone too long' FROM shoppers WHERE length(phone) > 18
    UNION ALL SELECT customer_num, 'bad state' FROM shoppers
        WHERE state IS NOT NULL AND NOT regexp_full_match(upper(trim(state)), '[A-Z]{2}')
    UNION ALL SELECT customer_num, 'bad zipcode' FROM shoppers
        WHERE zipcode IS NOT NULL AND NOT regexp_full_match(trim(zipcode), '[0-9]{5}')
)
