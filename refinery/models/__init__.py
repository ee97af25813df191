"""Models trained on the product's own data. Each scores rows with native column expressions."""
