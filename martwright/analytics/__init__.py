"""Reports on sales, customers, sellers, deliveries and baskets."""
