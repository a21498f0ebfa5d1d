"""Log-based health reporting for loads and builds."""
