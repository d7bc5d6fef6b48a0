-- Daily revenue, payments and running balance per customer.
SELECT * FROM ledger
