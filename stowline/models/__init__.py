"""Models trained on the fleet inventory and its request logs."""
