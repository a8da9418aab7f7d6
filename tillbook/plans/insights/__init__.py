"""Jobs for dashboards, basket analysis and machine learning models."""
