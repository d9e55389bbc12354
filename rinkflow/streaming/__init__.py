"""rinkflow.streaming"""
