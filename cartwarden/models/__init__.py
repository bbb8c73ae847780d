"""Machine learning models that validate and extend the hand-written rules."""
