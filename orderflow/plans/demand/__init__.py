"""Outlet demand analysis: order quantities, market baskets and item reach."""
