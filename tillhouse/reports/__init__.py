"""Reports on sales, products and customers."""
