"""Product movement, stock levels, replenishment and transfers."""
