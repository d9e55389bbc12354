"""rinkflow.operators"""
