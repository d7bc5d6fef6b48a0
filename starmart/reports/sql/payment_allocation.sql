-- Where each order and each receipt overlap when both are laid end to end, oldest first.
SELECT * FROM allocations
