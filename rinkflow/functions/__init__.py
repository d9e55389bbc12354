"""rinkflow.functions"""
