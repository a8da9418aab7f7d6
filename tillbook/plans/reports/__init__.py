"""Jobs that build and publish the sales reports."""
