-- Customers within the declared widths, state and zipcode trimmed and upper-cased.
SELECT customer_num, fname, lname, company, address1, address2, city,
       nullif(upper(trim(state)), '') AS state, nullif(upper(trim(zipcode)), '') AS zipcode,
       phone, status
FROM shoppers
WHERE coalesce(length(fname), 0) <= 15 AND coalesce(length(lname), 0) <= 15
  AND coalesce(length(city), 0) <= 15 AND coalesce(length(company), 0) <= 20
  AND coalesce(length(address1), 0) <= 20 AND coalesce(length(address2), 0) <= 20
  AND coalesce(length(phone), 0) <= 18
