"""Trend and risk models. Predictive models train on earlier bars and score later ones."""
