"""Account and device behaviour over time: coupon abuse, card testing, velocity and profiles."""
