"""Classifiers: logistic regression, decision trees and nearest neighbours."""
