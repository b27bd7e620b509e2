"""Loan circulation analytics by branch, inventory and member."""
