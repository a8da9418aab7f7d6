"""Jobs for product movement, stock levels and replenishment."""
